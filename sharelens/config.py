"""Settings of a recommendation run."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RecommenderConfig:
    """Constants of the recommender and the switches that change its output.

    The defaults are the recommender's published settings: rank 10, 20
    alternating iterations, regularisation 0.01 scaled by each row's number of
    ratings, confidence weight 1.0, at most 20 links per user, and the blend
    0.6 interest + 0.25 freshness + 0.15 popularity.
    """

    top_k: int = 20
    rating_weight: float = 0.6
    freshness_weight: float = 0.25
    popularity_weight: float = 0.15
    rank: int = 10
    max_iter: int = 20
    reg_param: float = 0.01
    alpha: float = 1.0
    seed: int = 42
    # Decimals that ratings are rounded to before links are compared; None: not at all.
    # Links with the same sharers have the same rating only up to rounding errors.
    rating_digits: int | None = None
    # "integer": freshness and popularity are scaled by integer division, so
    # each is 0 or 1; "continuous": real division, values in [0, 1].
    scaling: str = "integer"
    # "rating": the interest signal is the predicted rating; "index": it is
    # minus the link's place in the model's ranking.
    interest: str = "rating"
    # "keep": users without a new result keep their stored one; "drop": they
    # lose it.
    stale: str = "keep"
    # Scoring runs on a grid of user blocks x link blocks. The number of tasks
    # is the larger of twice the parallelism and (users x links) / pairs_per_task;
    # the split between user and link blocks keeps the volume of copied factors
    # and returned rows smallest. A block never holds more than *_block_rows rows, and a task holds
    # at most scores_per_chunk scores at a time.
    pairs_per_task: int = 1 << 34
    user_block_rows: int = 1 << 16
    item_block_rows: int = 1 << 18
    scores_per_chunk: int = 1 << 22
    # User and link blocks of the ALS fit; each alternating step runs one task
    # per block. None: enough for RATINGS_PER_BLOCK ratings each, at least 10.
    als_blocks: int | None = None
    # How the factorisation is solved, at any size. "blocked": Spark ML's ALS,
    # one task per block of users or links. "aggregated": the same normal
    # equations summed per rating with map-side combining, so that no single
    # user or link lands in one task; slower on small data.
    als_solver: str = "blocked"

    def __post_init__(self) -> None:
        if self.scaling not in ("integer", "continuous"):
            raise ValueError(f"scaling must be 'integer' or 'continuous', not {self.scaling!r}")
        if self.interest not in ("rating", "index"):
            raise ValueError(f"interest must be 'rating' or 'index', not {self.interest!r}")
        if self.stale not in ("keep", "drop"):
            raise ValueError(f"stale must be 'keep' or 'drop', not {self.stale!r}")
        if self.top_k < 1:
            raise ValueError("top_k must be at least 1")
        if self.als_solver not in ("blocked", "aggregated"):
            raise ValueError(f"als_solver must be 'blocked' or 'aggregated', not {self.als_solver!r}")
        if self.als_blocks is not None and self.als_blocks < 1:
            raise ValueError("als_blocks must be at least 1")

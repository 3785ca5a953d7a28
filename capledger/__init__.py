"""capledger: salary-cap, draft-capital and win-rate analytics on Spark.

The library turns published player contracts, draft selections, game
schedules and a few hand-made lookup sheets into the tables a study of
team resource allocation needs: how each franchise spends its salary cap
and its draft capital across position groups, and how often it wins.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans the shuffles. Entry points that read paths and return
results live in :mod:`capledger.plans`.
"""

from capledger.config import AllocationConfig

__all__ = ["AllocationConfig"]

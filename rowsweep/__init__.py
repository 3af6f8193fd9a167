"""rowsweep: set-based lifecycle jobs for related tables on Spark.

Customer and product purges with their cascades, tree and chain walks,
shop catalogue synchronisation, change-log replay, and table snapshots,
restores, publication and compaction, all expressed as DataFrame plans.
"""

__all__ = ["session"]

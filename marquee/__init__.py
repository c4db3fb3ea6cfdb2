"""Daily film and TV popularity analytics on Spark.

The package turns landed feed pages, detail responses and bulk title files into
bronze tables, a daily title snapshot (silver) and five daily metrics (gold),
keeps a restorable history, and answers report queries over the metrics.
Every job is a DataFrame plan; nothing gathers title-level rows on the driver.
"""

__all__ = ["schemas", "tables", "workspace"]

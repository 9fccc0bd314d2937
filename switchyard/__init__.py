"""switchyard: retail customer switching and segmentation analytics on Spark.

The library explains changes in product volume (new and lapsed customers,
changed spending, switching between assortments), measures the switching that
accompanies promotions and relates it to discount depth, and segments customers
by consumption.  Every operator is a function from DataFrames to a DataFrame,
built from Spark's own expressions so that Catalyst plans the work.

Packages:

* ``sources``   - declared input schemas, readers, batch ingest with quarantine.
* ``functions`` - column helpers: exact measure sums, safe division, bounded
  broadcasts, distributed exact ranking, rank correlation.
* ``operators`` - the analytical operators (gains and loss, promotions,
  segmentation, history, data checks, approximate reports).
* ``plans``     - end-to-end jobs that read the tables, write their
  intermediate and final tables, and per-query builders over a data folder.
* ``streaming`` - continuous ingest of sales lines and the daily summary merge.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

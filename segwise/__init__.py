"""segwise: shopper segmentation on Spark.

Cleans raw transaction tables, reduces them to Length, Recency, Frequency and
Monetary (LRFM) per customer, trains and applies fuzzy c-means, names the
segments, matches them to promotions and reports on activity, trends and the
scoring history.  Every operator is a lazy ``DataFrame -> DataFrame`` step.
"""

__version__ = "0.1.0"

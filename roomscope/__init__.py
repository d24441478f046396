"""roomscope: Spark-native analytics for short-term rental listings.

The package reads wide flat listing scrapes and nested listing records,
computes price, amenity, review and city reports, stores them as versioned
tables, serves parameterised views over them, keeps listing records current
from a JSON message feed (batch or Structured Streaming), and generates
repeatable synthetic listings of any size.  Every job is a lazy DataFrame
plan built from built-in Spark SQL functions.
"""

__version__ = "0.1.0"

"""Event-registration analytics on Apache Spark.

Turns raw conference registrations, an event calendar and audience pools into
booking series, spike reports, attendance imputations, booking models and
forecasts.  Every operator takes and returns Spark DataFrames and handles any
number of events, pools, folds or parameter candidates in one job.
"""

__version__ = "0.1.0"

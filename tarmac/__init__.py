"""tarmac: a Spark-native ELT library for flight delay and cancellation analytics.

Raw flight, carrier and airport rows (from CSV exports or from a JSON message
log) are cleaned, typed, enriched with lookup attributes and rolled up into
KPI tables by carrier, by origin airport and by month and weekday.  Every step
is a DataFrame-to-DataFrame function; jobs that write tables or run streams
take their locations as arguments.
"""

__version__ = "0.1.0"

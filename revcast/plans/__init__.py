"""End-to-end jobs: each reads the raw tables under a location and returns a DataFrame.

Every job takes ``(spark, location)``; ``location`` is the folder holding the
raw tables (``ad_log``, ``ir_df``, ``qoe_df``, ``model_aliases``).  Jobs that
write tables put them in the ``revcast`` schema of the session catalog unless
told otherwise.
"""

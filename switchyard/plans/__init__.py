"""End-to-end jobs and per-query builders over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` - the folder holding
``<table>.parquet`` inputs - and returns a DataFrame.  Jobs also write their
intermediate and final tables under the session's output root (see
:mod:`switchyard.functions.session`); re-running a job replaces its tables.
"""

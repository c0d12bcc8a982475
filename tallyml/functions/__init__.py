"""Column expressions shared by the jobs; all are built-in Spark functions.

* ``text``    - line splitting, the tokeniser, n-grams, stop-word removal
  inside arrays, per-letter counts.
* ``records`` - trimming, record-line tests, field splitting and access,
  missing markers, plain-number casts, label spelling.
* ``time``    - UTC calendar dates and months, independent of the session
  time zone.
"""

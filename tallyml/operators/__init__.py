"""Reusable DataFrame operators.

* ``text``        - tokens, next-word pairs, letter/word/n-gram counts, stop
  words (inline, broadcast or shuffle by list size), global and per-group
  top-k, per-row profiles.
* ``records``     - parsing raw delimited lines into named fields, cleaning
  (missing markers, plain-number casts, label spelling) and line status.
* ``features``    - train-fitted category vocabularies and label codes, vector
  assembly and its long form.
* ``preparation`` - the fitted record preparation used by batch and stream
  jobs, with the reason each rejected line is left out.
* ``metrics``     - confusion counts, class-weighted metrics, the score ladder
  (skew-safe running sums over distinct scores), ROC area and curves,
  F-measure by threshold, best thresholds.
* ``models``      - forest and boosted-tree pipelines, scoring, hash-derived
  folds, grid search, importances and best parameters.
"""

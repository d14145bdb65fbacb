"""Detection and redaction of personally identifiable information (PII).

``patterns`` detects fixed-format PII: email and IP addresses, card and phone numbers. ``tagger`` adds
context-dependent PII, such as names and passwords, using the skip-chain conditional random field in ``field``.
``jobs`` runs both over DataFrames.
"""

from starloom.llm.pii.jobs import find_spans, fit_tagger, redact, self_trained_tagger

__all__ = ["find_spans", "fit_tagger", "redact", "self_trained_tagger"]

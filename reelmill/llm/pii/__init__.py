"""PII detection and redaction using gradient boosting over candidate spans, evaluated in pure Spark SQL expressions.

``candidates`` generates overlapping spans and their features, ``examples`` provides annotated training sentences,
``boosting`` fits the trees, and ``redaction`` selects and replaces spans. ``expressions`` contains shared helpers.
"""

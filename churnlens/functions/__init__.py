"""Column expressions and fixed vocabularies used by the churn report."""

from churnlens.functions import labels, vocab

__all__ = ["labels", "vocab"]

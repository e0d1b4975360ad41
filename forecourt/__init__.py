"""Spark jobs that build a used-car pricing dashboard from crawled classified-ad pages."""

from forecourt.config import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]

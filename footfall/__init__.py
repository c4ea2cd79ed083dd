"""Clickstream analytics and reporting-site indexing on Apache Spark."""

from footfall.rules import CleaningRules, SessionRules, SiteRules

__all__ = ["CleaningRules", "SessionRules", "SiteRules"]

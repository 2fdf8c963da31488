"""strata: a PySpark engine for layered batch data lakes.

Subscriber records move from delimited delivery files through a raw text layer, a landing layer, a typed and
validated curated layer and a feature layer, then out to CSV exports and document collections. Every step is a
reusable DataFrame operator; the churn pipeline is one configuration of them (see ``strata.churn``).
"""

__all__ = ["churn", "spec"]

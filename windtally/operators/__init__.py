"""DataFrame transformations that process all scenarios and years in a single query plan.

Operators expect missing values as null, never NaN; the ``windtally.sources`` readers ensure this.
"""

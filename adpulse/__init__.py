"""adpulse: Spark jobs for job-advert tracking events.

Raw topic messages (click, conversion, qualified, unqualified) are decoded,
rolled up into hourly facts per job, campaign, group and publisher, enriched
with the owning company, and reported on.  The same DataFrame operators serve
batch tables and Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

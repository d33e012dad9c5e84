"""peerlens: a Spark warehouse that compares one channel's videos with competitors'.

Raw feeds (competitor CSV lines, stored API responses, the own channel's daily and
per-video exports) are typed and deduplicated into clean tables, narrowed to
comparable cohorts by keyword rules and duration, and rolled up into marts: weekly
own-channel totals, per-segment competitor statistics and the strategy comparison.
Every step is a DataFrame -> DataFrame function, so Catalyst plans the whole chain.
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]

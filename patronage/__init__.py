"""Customer-value and retention analytics on Spark.

From a table of invoice lines the package builds point-in-time customer
features and labels at many cutoff dates, trains churn, spend and revenue
models with Spark MLlib, scores expected value and expected loss into a
prediction store partitioned by cutoff, and chooses whom to contact under a
budget and a capacity, with reports on return on investment.

Every step is a function from DataFrames to DataFrames; only sinks, model
fits and small scalar lookups run Spark actions.
"""

from patronage.config import CampaignParams, SplitParams, WindowParams

__all__ = ["CampaignParams", "SplitParams", "WindowParams"]

"""churnwise: retention analytics for music-streaming event logs on Spark.

Cleans and profiles raw app event logs, builds point-in-time behavioural
features and an inactivity (churn) label per user, trains and evaluates a
class-balanced random forest, scores users in batch or as a stream, and
watches the features for drift so that the model is retrained and promoted
when the data changes.
"""

__version__ = "0.1.0"

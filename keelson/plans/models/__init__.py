"""Prediction, segmentation and recommendation models trained on event data."""

from keelson.plans.models.conversion import new_user_conversion_prediction
from keelson.plans.models.outlook import churn_prediction, user_revenue_forecast
from keelson.plans.models.recommendations import ship_recommendations
from keelson.plans.models.segments import player_segments

__all__ = [
    "churn_prediction",
    "new_user_conversion_prediction",
    "player_segments",
    "ship_recommendations",
    "user_revenue_forecast",
]

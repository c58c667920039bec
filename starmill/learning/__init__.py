"""Models trained on historical marketplace data: location estimates, predictions, forecasts and recommendations."""

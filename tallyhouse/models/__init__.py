"""Risk scoring, forecasting and segmentation models trained on staged historical data."""

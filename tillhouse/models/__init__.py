"""Models trained on sales history: risk scoring, segmentation, forecasting and recommendations."""

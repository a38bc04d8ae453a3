"""Models trained on order history: customer clustering, repeat purchase scoring, forecasting and recommendations."""

"""Statistical estimates: sketches, regression models, forecasts and risk scores."""

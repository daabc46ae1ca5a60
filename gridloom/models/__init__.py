"""Models trained on the fact table and reports: daily shapes, forecasts, robust fits and detectors."""

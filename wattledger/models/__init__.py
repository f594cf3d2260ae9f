"""Models trained on the silver tables: output forecasts, outage risk and load shapes."""

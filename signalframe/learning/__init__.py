"""Models trained on per-minute metrics: traffic forecasting, fault detection and outlier scoring."""

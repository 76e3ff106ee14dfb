"""Time series analysis of signals: resampling, smoothing, outliers, shifts and temperature."""

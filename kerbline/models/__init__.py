"""MLlib models: severity classifiers, hotspot centres and the daily forecast."""

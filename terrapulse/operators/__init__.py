"""DataFrame -> DataFrame operators. Each declares a logical plan only; nothing here collects."""

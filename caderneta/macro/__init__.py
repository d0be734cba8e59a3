"""Macroeconomic context: inflation and other series, state revenue, human development, forecasts."""

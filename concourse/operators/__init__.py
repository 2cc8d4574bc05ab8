"""DataFrame logic of every query: functions from tables to result frames."""

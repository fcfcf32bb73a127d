"""Filtered, sorted and presentation-ready views of the data marts for APIs and dashboards."""

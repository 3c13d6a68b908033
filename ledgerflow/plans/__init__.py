"""Table storage and the daily build."""

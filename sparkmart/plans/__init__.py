"""The question-and-answer data pipeline: clean layer, warehouse, analytics and loads."""

"""Models trained on Spark that complement the heuristic rules and scores."""

"""Models trained on parsed games. Training and scoring both run as Spark jobs."""

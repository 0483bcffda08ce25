"""Find, score and review mentions of patients' origin in clinical notes with Spark."""

__version__ = "0.1.0"

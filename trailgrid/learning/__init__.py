"""Machine learning jobs on trajectories: prediction, recommendation and map inference."""

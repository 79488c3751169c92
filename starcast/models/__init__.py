"""Rating prediction models based on a global mean, movie effects and user effects, with evaluation utilities."""

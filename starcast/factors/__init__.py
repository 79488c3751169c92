"""Matrix factorization: a rating is predicted as the dot product of user and movie factors."""

"""DataFrame -> DataFrame building blocks of the recommender and the click pipelines."""

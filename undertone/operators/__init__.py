"""DataFrame transformations.

Reviews and products use the column names of their relational schemas; ``asin`` is the product ID.
"""

"""Weekly business activity from review-site data, as Spark jobs.

``functions`` holds column expressions, ``operators`` DataFrame transforms,
``sources`` readers and writers, ``plans`` the queries and jobs over a folder
of tables, and ``streaming`` the Structured Streaming jobs.
"""

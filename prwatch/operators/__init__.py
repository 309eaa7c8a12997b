"""DataFrame operators: repositories, versions, TF-IDF, the network, metrics and serving."""

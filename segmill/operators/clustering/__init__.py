"""K-means, Gaussian mixtures, agglomerative clustering and DBSCAN."""

n * sqrt(n - 1) / (n - 2) * s3 / s2 ** 1.5

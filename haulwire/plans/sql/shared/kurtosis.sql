(n * (n + 1.0) * (n - 1) * s4 / s2 ** 2 - 3 * (n - 1) ** 2) / ((n - 2) * (n - 3))

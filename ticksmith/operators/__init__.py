"""DataFrame -> DataFrame operators for tick cleaning, filtering, integrity and ids."""

"""Statistical models of zones and traffic. Spark aggregates the data to sufficient statistics before fitting."""

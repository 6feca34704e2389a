"""churnlab: a customer-retention modelling job and its monitoring, as Spark jobs."""

"""Company financial-distress scoring as Spark DataFrame operators."""

"""Column expression helpers. They use only built-in Spark functions, so execution stays in the JVM."""

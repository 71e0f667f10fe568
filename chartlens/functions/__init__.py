"""Native Column expressions that run entirely in the JVM and never trigger a Spark job."""

"""JVM-native column expressions for time, text and geometry."""

"""Column expressions shared by the reports. All are built-in Spark
functions, evaluated in the JVM; none calls back into Python."""

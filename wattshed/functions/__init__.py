"""Column expressions, all evaluated in the JVM.

Text functions take a column or its name. Number, calendar and geometry functions take a column
name or any SQL expression. All of them return a `Column`.
"""

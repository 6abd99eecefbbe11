"""Native column expressions for parsing, formulas and alert rules, evaluated entirely in the JVM."""

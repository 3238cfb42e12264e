"""Jobs composing the operators into published tables and reports."""

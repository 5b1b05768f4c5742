"""Jobs: compositions of operators over a landed root, one function per report."""

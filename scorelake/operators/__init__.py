"""DataFrame -> DataFrame operators: reshaping workbooks, cleaning bronze,
validating layers, and the marts and analyses over silver."""

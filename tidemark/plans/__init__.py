"""Ready-made queries over the questionnaire tables (answer and question
change logs, form events, questions, options). Each query is a function of
``(spark, table_dir)`` returning a DataFrame."""

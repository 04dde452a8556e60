"""Weather, climate and labour-market analytics on PySpark."""

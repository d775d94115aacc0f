"""Which recipes suit which dietary flags, judged by the names of their ingredients.

Only a name that holds a listed word counts as that food. Categories aren't
used, as they are entered freely. Halal and kosher cover ingredients, not how
an animal was slaughtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.operators.spellings import plain_name

# Words that name each kind of food, in the singular.
FOODS = {
    "pork": "pork bacon ham lard prosciutto pancetta chorizo salami",
    "meat": "meat beef veal lamb mutton venison rabbit chicken turkey duck goose mince steak "
            "sausage gelatin gelatine",
    "fish": "fish salmon cod tuna trout herring mackerel haddock sardine anchovy anchovies dashi",
    "shellfish": "shellfish prawn shrimp crab lobster mussel clam oyster scallop squid octopus",
    "dairy": "milk buttermilk cream crème butter cheese yogurt yoghurt gruyère parmesan mozzarella "
             "cheddar feta ricotta smetana ghee whey brisée",
    "egg": "egg mayonnaise meringue",
    "honey": "honey",
    "nuts": "nut almond walnut hazelnut pistachio cashew pecan macadamia peanut marzipan praline",
    "gluten": "wheat flour barley rye oat spelt semolina couscous bulgur bread pasta noodle soy miso "
              "seitan beer brisée",
    "alcohol": "wine beer rum brandy whisky whiskey vodka sake liqueur mirin",
    "salt": "salt salted soy miso dashi stock bouillon bacon ham anchovy anchovies feta pickled",
}
# Foods that each dietary flag rules out; kosher also rules out meat together with dairy.
FLAGS = {
    "vegan": "pork meat fish shellfish dairy egg honey",
    "vegetarian": "pork meat fish shellfish",
    "gluten-free": "gluten",
    "dairy-free": "dairy",
    "nut-free": "nuts",
    "low-sodium": "salt",
    "halal": "pork alcohol",
    "kosher": "pork shellfish",
}
# The second word of these names misleads: coconut milk isn't dairy, rice flour has no gluten.
MISLEADING = (
    ("coconut almond cashew hazelnut peanut nut oat soy rice cocoa vegan dairy-free",
     "milk cream butter cheese yogurt yoghurt"),
    ("rice corn potato chickpea coconut almond buckwheat gluten-free", "flour noodle bread pasta"),
)


def _words(listed: str) -> str:
    """A pattern for any of the words, alone or in the plural."""
    return rf"(?<!\p{{L}})({'|'.join(listed.split())})(e?s)?(?!\p{{L}})"


def foods_in(name: Column) -> dict[str, Column]:
    """For each kind of food, whether a plain ingredient name holds it."""
    for first, second in MISLEADING:
        name = F.regexp_replace(name, rf"{_words(first)} {_words(second)}", "$1")
    return {food: name.rlike(_words(listed)) for food, listed in FOODS.items()}


def recipe_diets(recipes: DataFrame, links: DataFrame, ingredients: DataFrame) -> DataFrame:
    """(recipe_id, created_at, diets): the dietary flags that each recipe meets.

    A recipe without ingredients, or with one that the catalog doesn't know,
    meets none, as nothing shows that it is safe.
    """
    named = ingredients.select(F.col("id").alias("ingredient_id"), plain_name(F.col("name")).alias("plain"))
    known = named.where("plain IS NOT NULL").select(
        "ingredient_id", F.lit(True).alias("known"),
        *[found.alias(food) for food, found in foods_in(F.col("plain")).items()])
    held = links.select("recipe_id", "ingredient_id").join(known, "ingredient_id", "left").groupBy(
        F.col("recipe_id").alias("id")).agg(
            F.every(F.coalesce("known", F.lit(False))).alias("known"),
            *[F.bool_or(food).alias(food) for food in FOODS])

    def met(flag: str, ruled_out: str) -> Column:
        broken = F.array_contains(F.array(*ruled_out.split()), True)
        if flag == "kosher":
            broken |= (F.col("meat") & F.col("dairy"))
        return F.when(F.col("known") & ~broken, F.lit(flag))

    return recipes.select("id", "created_at").join(held, "id", "left").select(
        F.col("id").alias("recipe_id"), "created_at",
        F.array_compact(F.array(*[met(*rule) for rule in FLAGS.items()])).alias("diets"))


def _bits(flags: Column) -> Column:
    """A set of known flags as a number with one bit for each."""
    return sum((F.array_contains(flags, flag).cast("int") * (1 << i) for i, flag in enumerate(FLAGS)),
               F.lit(0))


def recipes_for_accounts(users: DataFrame, diets: DataFrame, newest: int = 10) -> DataFrame:
    """For each account how many recipes suit all its flags, and the newest of them.

    Returns user_id, flags (without outer spaces, in lower case, each once),
    unknown_flags, recipes and newest_recipes. No recipe is known to suit an
    account with a flag that isn't in ``FLAGS``; all suit one without flags.
    Recipes are grouped by the flags they meet and accounts by those they
    have, so accounts are never paired with recipes one by one.
    """
    flags = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.coalesce("dietary_flags", F.array().cast("array<string>")),
                    lambda flag: F.lower(F.trim(flag))), lambda flag: flag != "")))
    accounts = users.select(F.col("id").alias("user_id"), flags.alias("flags")).withColumn(
        "unknown_flags", F.array_except("flags", F.array(*map(F.lit, FLAGS)))).withColumn(
        "asked", F.when(F.size("unknown_flags") == 0, _bits(F.col("flags"))))

    met = diets.select("recipe_id", "created_at", _bits(F.col("diets")).alias("met"))
    asked = F.explode(F.filter(F.sequence(F.lit(0), F.lit((1 << len(FLAGS)) - 1)),
                               lambda x: x.bitwiseAND(F.col("met")) == x)).alias("asked")
    counts = met.groupBy("met").count().select(asked, "count").groupBy("asked").agg(
        F.sum("count").alias("recipes"))

    def first(rows: DataFrame, group: str) -> DataFrame:
        order = Window.partitionBy(group).orderBy(F.desc_nulls_last("created_at"), "recipe_id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= newest)

    listed = first(first(met, "met").select(asked, "recipe_id", "created_at"), "asked").groupBy(
        "asked").agg(F.sort_array(F.collect_list(F.struct("place", "recipe_id"))).alias("listed"))
    return accounts.join(counts.join(listed, "asked"), "asked", "left").select(
        "user_id", "flags", "unknown_flags", F.coalesce("recipes", F.lit(0)).alias("recipes"),
        F.coalesce("listed.recipe_id", F.array().cast("array<string>")).alias("newest_recipes"))
